"""Rating prediction for requests submitted as JSON or through a form."""
