"""End-to-end jobs: each reads the landed tables it needs from a folder and
returns (and where the job calls for it, writes) its result."""
