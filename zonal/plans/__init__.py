"""End-to-end analyses over the shot log, the ticket feed and wide vectors."""
