"""Graph and similarity jobs for records, people and audiences."""
