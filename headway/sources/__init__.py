"""Readers and parsers for landed inputs: timetables, feeds, payloads, requests."""
