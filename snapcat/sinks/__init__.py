"""Writers: landed records, flat text tables and committed catalog versions."""
