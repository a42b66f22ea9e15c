"""Writers for report tables, CSV exports and tables that are updated in place."""
