"""DataFrame-to-DataFrame operators: decoding, reports, batching, surveys and motion."""
