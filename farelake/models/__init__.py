"""Models trained on trip data. Predictive models are fitted with the last month held out."""
