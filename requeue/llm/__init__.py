"""Operations of a training-data pipeline: tokens, personal data, duplicates, filters, search."""
