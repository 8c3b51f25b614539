"""Idempotent jobs that apply releases, deliveries and withdrawals to an existing warehouse."""
