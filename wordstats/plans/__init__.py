"""The top-words report in its plan shapes, the batch jobs that write it, and the yearly incremental merge."""
