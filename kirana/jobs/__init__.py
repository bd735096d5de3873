"""End-to-end warehouse loads and exports that write tables."""
