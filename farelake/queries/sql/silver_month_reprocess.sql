SELECT * FROM reissued_silver
