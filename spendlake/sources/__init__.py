"""Readers for landed billing data and the zone store that the loads write."""
