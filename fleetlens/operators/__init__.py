"""DataFrame-to-DataFrame operators: cleaning, proximity, speeds and route summaries."""
