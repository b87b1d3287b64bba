"""The property preset: data model, star-schema build, warehouse loads and the job functions."""
