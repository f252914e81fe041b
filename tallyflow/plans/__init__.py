"""Query plans: one function per job, taking a session and a dataset folder."""
