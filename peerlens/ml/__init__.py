"""Feature engineering, training and evaluation for the payment and high-cost models."""
