"""Generic DataFrame operators with no CRM-specific logic."""
