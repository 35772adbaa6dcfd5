"""End-to-end jobs: ingest, snapshots, rankings and reports, with their outputs."""
