"""DataFrame -> DataFrame operators: filters, aggregates, ordering, audits, lateness and offsets."""
