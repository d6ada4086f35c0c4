"""Model children's height as a function of age, birth length and sex."""
