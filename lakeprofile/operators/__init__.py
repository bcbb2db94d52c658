"""DataFrame-to-DataFrame operators: cells, aggregations, top values, merges and analyses."""
