"""DataFrame operators of the feature pipeline: windowed activity counts, rates,
count expansion, key-list lookups, reply decoding, data-quality profiles and
snapshot comparisons."""
