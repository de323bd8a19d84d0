"""Security monitor queries for individual rules and the full rule set."""
