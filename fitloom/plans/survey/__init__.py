"""School study jobs for the student, teacher and school head questionnaires."""
