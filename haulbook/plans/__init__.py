"""Fleet business logic as DataFrame transformations, independent of any source or sink."""
