"""Plans derived from the landing zone: which files a folder watcher reads, when, and in which
micro-batch, and the typed records those files carry."""
