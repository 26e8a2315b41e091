"""Column expressions shared by the jobs: time, age bands, numeric transforms and headers."""
