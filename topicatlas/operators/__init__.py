"""Table operators: projections, filters, joins, first-row selection, facets and reports."""
