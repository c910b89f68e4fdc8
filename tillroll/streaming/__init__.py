"""Structured Streaming versions of the sales jobs.

landing   the landing zone layout, its writer and its stream readers
jobs      the streaming queries and readers of what they publish
publish   snapshot and append publishing with commit records
"""
