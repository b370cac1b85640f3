"""Predictive models trained on the listening history."""
