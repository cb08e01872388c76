"""DataFrame -> DataFrame operators, one per report, audit or cleaning step."""
