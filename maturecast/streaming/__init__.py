"""Incremental maintenance: the streamed early rollup and the realized rollup merge."""
