"""Comic character catalogue: CSV import and export, messaging, charts and team networks."""
