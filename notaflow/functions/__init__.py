"""Column expressions used by the jobs: text, numbers, dates, codes and formats."""
