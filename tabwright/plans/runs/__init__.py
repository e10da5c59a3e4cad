"""Reports on past training runs, built from their mini-batch logs."""
