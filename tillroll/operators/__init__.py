"""DataFrame transformations for cleaning, profiling and reporting, plus shared helpers."""
