"""Training-data operators: quality, URL filters, deduplication, mixing, packing, extraction, secrets, chat."""
