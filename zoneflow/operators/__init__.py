"""DataFrame-to-DataFrame operators; each works on batch frames and, where noted, streams."""
