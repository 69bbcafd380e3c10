"""Readers and writers for the URL index, CDX lines, archives, intermediate datasets and job progress."""
