"""Machine learning models. Predictive models hold out the last week of events and train on the rest."""
