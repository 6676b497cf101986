"""Prediction and recommendation models trained on the database estate's historical data."""
