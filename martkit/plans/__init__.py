"""Marts, reports and loads for the retail and review feeds, composed from the operators."""
