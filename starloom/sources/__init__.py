"""Data sources and sinks: the CRM, page files, staged batches and the warehouse."""
