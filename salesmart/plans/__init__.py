"""Jobs: operators composed into runnable queries over a data folder."""
