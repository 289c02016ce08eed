"""Readers and writers: feed tables, the master list, zipped archives and stores."""
