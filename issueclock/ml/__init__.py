"""Features, splits and linear models for predicting how long an issue stays open."""
