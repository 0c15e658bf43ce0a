"""DataFrame -> DataFrame operators of the enrichment, the MEV labelling and the reports."""
