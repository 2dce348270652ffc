"""Predictive models for letter preparation and capacity planning."""
