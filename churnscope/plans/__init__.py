"""Plans: the star schema, reports, the dashboard and the layer refresh."""
