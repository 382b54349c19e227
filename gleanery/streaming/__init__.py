"""Structured Streaming versions of the jobs. Each resumes from its checkpoint on restart."""
