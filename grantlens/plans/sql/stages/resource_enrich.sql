SELECT * EXCLUDE (access) FROM policy_exposure
