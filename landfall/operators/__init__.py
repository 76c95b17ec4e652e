"""DataFrame -> DataFrame operators. Unless noted, each works on batch and streaming frames."""
