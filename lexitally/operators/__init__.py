"""DataFrame-to-DataFrame building blocks: tokens, counts, running totals,
rankings, sketches and fits."""
