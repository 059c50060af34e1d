"""Runtime support for jobs: shared storage, output publishing and restart recovery."""
