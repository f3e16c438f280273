"""Account-activity star schema: data model, loaders and analytical queries."""
