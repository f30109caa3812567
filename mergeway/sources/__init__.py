"""Sources: landed tables, API pages, sheet grids and workbooks."""
