"""Raw report cleaning: standardization, corrections, and region name or code changes."""
