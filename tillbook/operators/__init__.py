"""Distributed building blocks shared by the jobs."""
