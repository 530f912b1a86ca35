"""Data quality audits for CRM pages, staged batches and warehouse tables."""
