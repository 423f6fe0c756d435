"""Quality classifier that learns passage-level attention weights from document-level labels."""
