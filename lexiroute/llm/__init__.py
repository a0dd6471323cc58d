"""Training-data preparation: filtering, de-duplication, mixing, formatting and encoding of documents."""
