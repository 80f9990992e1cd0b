"""Column-level helpers: segment strings, locales, paths and clocks."""
