"""Runnable jobs of (session, folder): analyses, loads, the warehouse build, merges and the batch."""
