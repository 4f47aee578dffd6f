"""Operations of a training-data pipeline: mixing, packing, deduplication, archives, filters and models."""
