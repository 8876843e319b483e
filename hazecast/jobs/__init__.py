"""Schedulable batch jobs composed from operators and stores."""
