"""Jobs that join the sources into the film catalogue, audit it and publish it."""
