"""Definitions of target tables, validation rules, views and the run schedule."""
