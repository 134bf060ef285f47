"""End-to-end batch jobs that ingest the publisher's files and publish them to a store."""
